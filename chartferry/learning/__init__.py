"""Models that suggest values missing from the source. Suggestions require staff confirmation.

Each job holds out a fifth of the labelled rows as a test set and reports its metrics on them.
"""
