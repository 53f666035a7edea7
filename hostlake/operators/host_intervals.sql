SELECT * FROM {{cpu_intervals}} WHERE cpu = 'all'
