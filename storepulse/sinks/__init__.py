"""Writers: message topics and stored tables."""
