"""Models trained on the ticket archive. Training and scoring both run as Spark jobs."""
