"""Operators that prepare a text corpus for training language models.

| Module | Purpose |
| --- | --- |
| ``quality_rules`` | Combines quality rules by weighted voting, without labels |
| ``quality_classifier`` | Trains a logistic regression quality classifier on labeled data |
| ``toxicity`` | Trains a convolutional toxicity classifier on labeled data |
| ``near_duplicates`` | Clusters documents by n-gram Jaccard similarity |
| ``repeated_passages`` | Removes passages that also appear in an earlier document |
| ``decontamination`` | Detects documents that quote benchmark items |
| ``personal_data`` | Detects and masks PII: addresses and card, account and phone numbers |
| ``secret_scan`` | Detects keys, passwords and other high-entropy strings |
| ``chat`` | Expands conversations into one training example per reply |
| ``packing`` | Packs token ids into sequences that need no padding |

``queries`` applies each operator to the tables in a source directory.

*Documents* are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise,
null text is treated as empty, text is never truncated, every row gets a result even if it is a
duplicate or has a null id, and empty input produces empty output. Other columns pass through,
except that a result column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it need not be installed on executors. Models and filters,
# whose sizes are fixed by their settings, are broadcast as part of the task closure.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
