-- uses: premise_values
SELECT * FROM premise_values
