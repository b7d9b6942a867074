"""DataFrame -> DataFrame operators; each works on a stored table or a micro-batch."""
