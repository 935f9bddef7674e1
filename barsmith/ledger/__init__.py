"""The ledger of processed dates and the run window it implies."""
