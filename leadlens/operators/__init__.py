"""``DataFrame -> DataFrame`` building blocks of the scoring and activation jobs."""
