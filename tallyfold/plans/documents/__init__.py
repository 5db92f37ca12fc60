"""Transaction documents and dimensions: facts, links, history and incremental merges."""
