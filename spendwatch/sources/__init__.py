"""Readers and decoders of the input relations: change log, queue messages, topic records."""
