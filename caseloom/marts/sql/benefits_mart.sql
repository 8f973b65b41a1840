-- uses: benefit_states
SELECT * EXCLUDE (state) FROM benefit_states WHERE state = 'before'
