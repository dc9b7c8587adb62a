"""Sales-funnel and unit-economics jobs for PySpark.

The library transforms raw CRM and finance tables into a data mart that shows which sales channels
and lead segments recover their customer acquisition cost (CAC).
"""

__version__ = "0.1.0"
