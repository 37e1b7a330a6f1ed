"""DataFrame -> DataFrame building blocks. None of them knows the car column names."""
