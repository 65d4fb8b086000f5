"""Structured Streaming jobs that incrementally update warehouse tables from bulletins and feed messages.

No job sets a watermark, because messages can arrive weeks late and must still be processed. Where duplicates cannot
affect the result, state holds one entry per monthly value or station. Streams that count messages must also keep
every message ID in state for deduplication.
"""
