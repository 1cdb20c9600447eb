"""Feed schemas, typed reads, file admission and the versioned table warehouse."""
