"""DataFrame -> DataFrame operators: windows, ordered scans, ranking, joins."""
