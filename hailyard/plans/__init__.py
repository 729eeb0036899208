"""The warehouse models as logical plans: staging views, dimensions, the fact table and the marts."""
