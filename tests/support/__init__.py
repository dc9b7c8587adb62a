"""Shared test helpers."""

import pytest
