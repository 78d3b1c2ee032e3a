SELECT * FROM parsed_reads
