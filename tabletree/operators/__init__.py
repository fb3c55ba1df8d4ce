"""DataFrame operators that profile, clean, encode, sample and split labelled tables."""
