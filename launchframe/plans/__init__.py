"""The launch domain: normalised tables, analyses, reports and the daily load, as Spark jobs."""
