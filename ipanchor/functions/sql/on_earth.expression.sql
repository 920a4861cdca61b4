coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false)
