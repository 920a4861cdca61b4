SELECT * FROM network_dictionary WHERE $number_in_id < 0
