"""Jobs that keep the stored hierarchy current: refresh, backfill, repair and housekeeping."""
