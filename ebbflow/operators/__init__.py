"""DataFrame -> DataFrame building blocks of the retention analytics."""
