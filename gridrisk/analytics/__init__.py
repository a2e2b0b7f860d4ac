"""Reports on the risk table, the status history and the geography of the network."""
