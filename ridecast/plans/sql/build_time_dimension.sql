WITH $trips,
$instants
SELECT time_column, $calendar_fields FROM instants
