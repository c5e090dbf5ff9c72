"""Patient data erasure and de-identified claim extracts."""
