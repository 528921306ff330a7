"""Models trained with Spark MLlib. Each can be saved, reloaded and used to score new data."""
