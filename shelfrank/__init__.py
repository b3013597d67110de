"""Next-day item recommendations from large behaviour logs, built as Spark jobs."""
