time_column, temperature, dewpoint_temperature, relative_humidity, pressure,
windspeed, precipitation, feels_like, classification
