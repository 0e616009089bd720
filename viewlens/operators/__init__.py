"""DataFrame -> DataFrame building blocks. None of them brings rows back to the calling process."""
