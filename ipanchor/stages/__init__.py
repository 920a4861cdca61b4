"""Pipeline stages: DataFrame transformations from raw sightings to located IPs.

Every key starts with ``country_code``, so one job processes any number of countries independently.
"""
