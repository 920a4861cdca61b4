"""Structured Streaming jobs that keep stored tables up to date as files arrive.

None of them uses a watermark. Sightings can arrive weeks late and device clocks can run months
ahead, so any watermark would drop valid rows.
"""
