SELECT * FROM freq_median
