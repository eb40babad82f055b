FROM {{curate_backfill}}
