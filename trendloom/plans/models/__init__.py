"""Models trained on the logs. Model size is set by parameters, independent of data volume."""
