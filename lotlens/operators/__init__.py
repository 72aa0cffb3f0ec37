"""DataFrame-to-DataFrame operators: cleaning, statistics, words, similarity and graphs."""
