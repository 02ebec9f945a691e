"""Tables kept current by streams."""

#: Input of one micro-batch: many small files together, so that batches grow in number with the data, not the files.
BYTES_PER_TRIGGER = 1 << 30
