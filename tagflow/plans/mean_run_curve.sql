SELECT * FROM mean_curve
