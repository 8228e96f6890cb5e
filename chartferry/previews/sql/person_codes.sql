SELECT person_id, pop_sex, death_date, if(pop_sex = 1, 1, 2) AS gender,
       if(death_date IS NULL, 0, 1) AS rip
FROM person
