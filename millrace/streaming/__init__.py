"""The jobs as Structured Streaming queries (foreachBatch) and the watermark window stage."""
