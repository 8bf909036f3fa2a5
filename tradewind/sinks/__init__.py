"""Writers for job outputs: watchlists, archives, quarantines and outboxes."""
