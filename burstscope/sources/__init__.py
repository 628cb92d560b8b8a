"""Sources: table loading, raw archive decoding, word lists and LibSVM series."""
