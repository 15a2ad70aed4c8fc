SELECT gma, obs_date,
       if(isnan(sales), NULL, sales) AS sales,
       ['control', 'test'][gma_group + 1] AS arm,
       ['pre', 'test'][(obs_date >= DATE '2014-03-02')::INT + 1] AS phase,
       (monthname(obs_date) = 'January')::INT AS january,
       (monthname(obs_date) = 'February')::INT AS february,
       (monthname(obs_date) = 'March')::INT AS march,
       (isodow(obs_date) = 1)::INT AS monday,
       (isodow(obs_date) = 2)::INT AS tuesday,
       (isodow(obs_date) = 3)::INT AS wednesday,
       (isodow(obs_date) = 4)::INT AS thursday,
       (isodow(obs_date) = 5)::INT AS friday,
       (isodow(obs_date) = 6)::INT AS saturday,
       (isodow(obs_date) = 7)::INT AS sunday
FROM gma_sales JOIN gma_assignment USING (gma)
WHERE gma_group IN (0, 1)
