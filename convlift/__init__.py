"""Ad-click conversion analytics on Spark: features, models, reports and score exports."""

__version__ = "0.2.0"
