"""Raw record and star schema definitions shared by all jobs."""
