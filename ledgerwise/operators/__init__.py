"""``DataFrame -> DataFrame`` transforms over ledger, load-log and sheet tables."""
