"""The logical plans of the warehouse: staging models, intermediate models and the star schema."""
