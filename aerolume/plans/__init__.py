"""The data work: DataFrame -> DataFrame functions bound to the flight schema."""
