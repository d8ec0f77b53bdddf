-- uses: extreme_descent_profiles
SELECT descent, n_victims FROM extreme_descent_profiles WHERE side = 'bottom'
