"""The batch job and its operational workflows: reruns, backfills and corrections."""
