"""Models trained on the market history and persisted for later scoring."""
