SELECT * FROM risk
