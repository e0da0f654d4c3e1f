"""DataFrame operators: cleaning, scoring, reports, statistics and evaluation."""
