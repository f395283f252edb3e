"""Settings shared by the streams that read landed files."""

#: Spark ignores files much older than the newest one it has seen (7 days by default). Files may land
#: with any date here, so the limit is set to a century.
NO_AGE_LIMIT = "36500d"

#: Landed files taken into one micro-batch, by their size; a larger file makes a batch of its own.
#: Every micro-batch has fixed costs, so many small files are read together.
BATCH_BYTES = 512 * 1024 * 1024
