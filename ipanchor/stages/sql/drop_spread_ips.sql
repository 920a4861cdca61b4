SELECT * FROM lasting_networks
ANTI JOIN (SELECT * FROM differently_named_pairs WHERE metres > 750) USING (country_code, ip)
