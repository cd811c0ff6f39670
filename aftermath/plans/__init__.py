"""Domain jobs: cleaning, validation, exploration, ingestion and modelling."""
