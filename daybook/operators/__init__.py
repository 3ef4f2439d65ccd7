"""DataFrame -> DataFrame operators of the event pipeline and its analytics."""
