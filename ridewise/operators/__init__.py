"""DataFrame operators: cleaning, coding, joins, statistics, sequences, sketches, graphs."""
