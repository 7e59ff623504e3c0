SELECT * FROM timing_cdf
