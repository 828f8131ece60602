valid_time_gmt, temp_c, dewpt, rh, pressure, wspd, precip_hrly, feels_like, wx_phrase
