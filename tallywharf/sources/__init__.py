"""Data sources and sinks: landing directories, file formats and persisted tables."""
