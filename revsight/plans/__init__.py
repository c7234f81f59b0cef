"""End-to-end plans: the lakehouse chain and the jobs built on it."""
