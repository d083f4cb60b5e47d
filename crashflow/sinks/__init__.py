"""Writers: topic publishing, the text archive and the serving tables."""
