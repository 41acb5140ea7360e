"""End-to-end jobs, and every step as a (spark, folder) query with its SQL statement."""
