valid_time_gmt IS NOT NULL AND temp_c IS NOT NULL AND dewpt IS NOT NULL AND rh IS NOT NULL AND pressure IS NOT NULL
AND wspd IS NOT NULL AND precip_hrly IS NOT NULL AND feels_like IS NOT NULL AND wx_phrase IS NOT NULL
