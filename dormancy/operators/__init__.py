"""DataFrame-to-DataFrame operators of the expiry job."""
