"""Jobs over the shop's tables: cleaning, loading, reports and the whole run."""
