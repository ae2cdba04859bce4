"""Operators that prepare text for language-model training: identify languages, find copies and
leaked benchmark items, score quality and toxicity, count and encode tokens, format and shard."""
